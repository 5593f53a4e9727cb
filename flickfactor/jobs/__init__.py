"""End-to-end jobs that read inputs, save outputs and print a report."""
