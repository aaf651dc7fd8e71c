"""End-to-end jobs that read inputs, write outputs and log a run summary."""
