"""Customer segmentation, profiles and purchase behavior."""
