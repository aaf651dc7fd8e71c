"""Head and adapter training. Examples stay on the executors; only parameters are transferred."""
