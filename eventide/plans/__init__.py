"""Plan building blocks that keep ordered, per-key work spread over the cluster."""

from eventide.plans.scans import floor_div, prefix_aggregate, previous_row

__all__ = ["floor_div", "prefix_aggregate", "previous_row"]
