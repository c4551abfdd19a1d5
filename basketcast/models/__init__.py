"""Distributed training, persistence and inference for next-order prediction models."""
