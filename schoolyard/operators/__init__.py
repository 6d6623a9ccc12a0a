"""DataFrame-to-DataFrame operators shared by the models.

- :mod:`.ranking`: top-1 per key by partial aggregation; global dense ids.
- :mod:`.joins`: exists flags.
- :mod:`.aggregates`: two-level distinct counts, sorted text lists, ratios.
"""

from . import aggregates, ranking

__all__ = ["aggregates", "ranking"]
