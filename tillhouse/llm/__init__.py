"""Text preprocessing for LLM training: filtering, deduplication, tokenisation and packing."""

from tillhouse.session import register_module_for_executors

register_module_for_executors(__name__)
