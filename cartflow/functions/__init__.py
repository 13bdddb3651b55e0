"""Shared column expressions for money, timestamps, funnel steps, payloads and recovery rules."""
