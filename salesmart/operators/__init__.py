"""DataFrame-to-DataFrame operators reused by the warehouse plans."""

from salesmart.operators.dedupe import dedupe_latest
from salesmart.operators.joins import broadcast_if_small, lookup_join
from salesmart.operators.keys import surrogate_key
from salesmart.operators.validity import current_versions, derive_validity, version_as_of

__all__ = ["dedupe_latest", "broadcast_if_small", "lookup_join", "surrogate_key", "current_versions",
           "derive_validity", "version_as_of"]
