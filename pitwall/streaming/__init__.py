"""Structured Streaming versions of the fastest-lap mart, the telemetry fact and the landing
of API responses. Each restarts from its checkpoint without losing or repeating output."""
