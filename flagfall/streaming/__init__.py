"""Structured Streaming jobs. Each tracks its progress in a checkpoint directory and is safe to stop at any point.

No job uses a watermark, because trips can arrive months late and must still be counted.
"""
