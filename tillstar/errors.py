"""Exception types that callers are expected to handle separately."""

from collections.abc import Mapping, Sequence


class InvalidDeliveryError(Exception):
    """Base class for non-retryable errors caused by invalid input data."""


class MalformedDeliveryError(InvalidDeliveryError):
    """A delivery contains a record, date, number or ID that cannot be parsed."""


class SchemaDriftError(InvalidDeliveryError):
    """A cleaned dataset no longer matches its baseline schema.

    ``changes`` has four lists per drifted dataset, under keys such as "users_added".
    """

    def __init__(self, changes: Mapping[str, Sequence[str]]):
        super().__init__(
            "; ".join(
                f"{name}: {entries}" for name, entries in changes.items() if entries
            )
        )
        self.changes = changes


class ConstraintViolationError(InvalidDeliveryError):
    """A write would violate one of the table's constraints."""


class WarehouseUnreachableError(Exception):
    """The warehouse does not exist at the given location, or the connection failed."""


class NoDataAvailableError(Exception):
    """Neither the warehouse nor the processed files can serve a request."""
