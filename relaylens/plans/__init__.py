"""Publishing the models to a catalog: schema names, build order, seeds and data tests."""
