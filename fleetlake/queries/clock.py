"""As-of timestamp for the predefined log queries, fixed to make results reproducible.

The underlying jobs and operators take the timestamp as an argument.
"""

from datetime import datetime, timezone

AS_OF = datetime(2026, 6, 27, 9, 0, tzinfo=timezone.utc)
