"""Jobs and reports: the layer loads, their pipelines and analyses of the feed."""
