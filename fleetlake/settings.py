"""Default thresholds and prices. Every job accepts them as arguments."""

from __future__ import annotations

from dataclasses import dataclass

LOOKBACK_DAYS = 7
BLOCKING_RATE = 0.05
HOT_DAYS = 90
RETENTION_DAYS = 400

MIB = 2**20
GIB = 2**30
TIB = 2**40

LAYERS = ("bronze", "silver", "gold")

# Reading columns that new batches may add to silver through schema evolution.
OPTIONAL_COLUMNS = ("skin_temp",)


@dataclass(frozen=True)
class LoadRules:
    """Validation rules for loading a batch.

    Attributes:
        lookback_days: Maximum number of days a row may arrive late and still be loaded.
        blocking_rate: Duplicate rate or null key rate above which gold is not published.
        optional_columns: New reading columns that silver accepts; others are only logged.
    """

    lookback_days: int = LOOKBACK_DAYS
    blocking_rate: float = BLOCKING_RATE
    optional_columns: tuple[str, ...] = OPTIONAL_COLUMNS

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError("the lookback cannot be negative")


@dataclass(frozen=True)
class Prices:
    """List prices in dollars: per TiB billed for queries, per GiB-month for storage."""

    query_per_tib: float = 6.25
    logical_active: float = 0.023
    logical_long_term: float = 0.016
    physical_active: float = 0.04
    physical_long_term: float = 0.02
    cold_files: float = 0.020


@dataclass(frozen=True)
class StorageClass:
    """An object storage class, priced in dollars per GiB-month stored and per GiB retrieved.

    A file deleted before ``minimum_days`` incurs an early deletion fee for the remaining days.
    """

    name: str
    store: float
    read: float
    minimum_days: int = 0


# List prices of the object storage classes, from the warmest to the coldest.
STORAGE_CLASSES = (
    StorageClass("standard", store=0.020, read=0.0),
    StorageClass("nearline", store=0.010, read=0.01, minimum_days=30),
    StorageClass("coldline", store=0.004, read=0.02, minimum_days=90),
    StorageClass("archive", store=0.0012, read=0.05, minimum_days=365),
)

DEFAULT_RULES = LoadRules()
LIST_PRICES = Prices()
