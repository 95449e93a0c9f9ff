SELECT product_id, months_sold, mean_quantity, stddev_quantity, variation_coeff, xyz_category
FROM demand_classes
