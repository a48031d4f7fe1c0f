"""Models fitted to the request log: classifiers, clustering, anomaly scoring and a click model."""
