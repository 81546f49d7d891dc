"""Regression on crop observations: feature preparation, fits, neighbour search
and scoring. Statistics are computed by Spark aggregations; only model
parameters (means, levels, a p x p normal-equation system) reach the driver."""
