"""Model fitting and iterative analyses. Only model parameters are collected to the driver."""
