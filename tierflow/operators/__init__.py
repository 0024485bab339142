"""DataFrame-to-DataFrame steps the layer jobs and reports are made of."""
