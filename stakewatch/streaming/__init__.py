"""Structured Streaming jobs.

Each job stores its checkpoint and tables under a warehouse directory and resumes from that checkpoint. Its
``start`` method accepts a trigger ``interval`` such as ``"10 seconds"`` to keep running; without one, the job
processes all available data and stops.
"""
