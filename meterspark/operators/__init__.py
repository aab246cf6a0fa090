"""DataFrame transformations that the jobs in ``meterspark.plans`` compose."""
