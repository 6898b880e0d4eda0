"""DataFrame-to-DataFrame transformations that do not read sources or publish outputs."""
