"""SCD Type 2 dimensions and the point-in-time facts and reports built on them."""
