"""Structured Streaming jobs that incrementally update tables as files arrive.

No watermark is used because deliveries can arrive months late and correct earlier ones. Each job processes all
available data and returns; rerunning it with the same ``output_dir`` resumes from its checkpoint.
"""
