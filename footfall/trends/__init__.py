"""Request trends over time. Windows run over days, weeks or quarters, so the date range bounds their size."""
