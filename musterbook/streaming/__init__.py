"""Streaming jobs that incrementally update output tables as rows arrive.

Rows can arrive months late and must not be dropped, so there are no watermarks. Each ``start_...``
function takes raw streams and an output directory and returns the running query; restarting with
the same directory resumes from the checkpoint. The named queries process all available data and
then stop.
"""
