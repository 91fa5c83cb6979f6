"""End-to-end jobs: the layer builds, model training and detection."""
