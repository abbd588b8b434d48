"""Live jobs on Structured Streaming.

Each job reads a log as a stream, decides lateness exactly as the log's
arrival order dictates, keeps its state in Spark's state store and writes
idempotently, so a job stopped at any point resumes from its checkpoint
without losing or repeating output.
"""
