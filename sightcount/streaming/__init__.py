"""Structured Streaming jobs.

Each job takes ``(spark, data_dir, out_dir, feed)``, runs until its feed ends and returns its stored
output. Restarting with the same ``out_dir`` resumes from the checkpoint. Results are independent
of trigger boundaries and file arrival order.
"""
