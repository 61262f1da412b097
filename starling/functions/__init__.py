"""Column expressions shared by the pipelines."""

from starling.functions import columns

__all__ = ["columns"]
