"""End-to-end jobs that read inputs, chain operators and publish outputs under a given folder."""
