"""The payment schema and the role of each column in feature preparation."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

SEED = 42
TEST_SIZE = 0.2

# Column names and data types of a raw payment file.
PAYMENT_HEADER = {
    "step": "bigint",
    "customer": "string",
    "age": "string",
    "gender": "string",
    "zipcodeOri": "bigint",
    "merchant": "string",
    "zipMerchant": "bigint",
    "category": "string",
    "amount": "double",
    "fraud": "bigint",
}

# Stored tables use the same column names in lowercase.
PAYMENT_TYPES = {name.lower(): dtype for name, dtype in PAYMENT_HEADER.items()}
PAYMENT_COLUMNS = tuple(PAYMENT_TYPES)
TEXT_COLUMNS = tuple(name for name, dtype in PAYMENT_TYPES.items() if dtype == "string")
NUMERIC_COLUMNS = tuple(
    name for name in PAYMENT_COLUMNS if name not in (*TEXT_COLUMNS, "fraud")
)

CATEGORICAL_FEATURES = ("age", "gender", "category")
NUMERIC_FEATURES = ("amount",)
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES
ZIP_CODE_COLUMNS = ("zipcodeOri", "zipMerchant", "zipcodeori", "zipmerchant")

# Columns added by this library to track row lineage and split assignment.
METADATA_COLUMNS = ("file_path", "line_no", "copy_no", "split")


@dataclass(frozen=True)
class Roles:
    """Column role configuration. The defaults describe the payment table.

    Names are matched exactly, and configured columns that are missing from a table are skipped. A column without
    a role is treated as a feature that is imputed but not encoded or scaled.

    Attributes:
        key: unique, non-null row key; random sampling is derived from it, which makes results reproducible.
        label: the target column; 1 means fraud.
        categorical: features that are encoded as integers.
        numeric: features that are standardized to z-scores.
        identifiers: columns that are cleaned but never used as features.
        droppable: columns that are dropped if they are constant.
    """

    key: str = "row_id"
    label: str = "fraud"
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    identifiers: tuple[str, ...] = ("step", "customer", "merchant", *ZIP_CODE_COLUMNS)
    droppable: tuple[str, ...] = ZIP_CODE_COLUMNS

    def features(self, columns: Iterable[str]) -> list[str]:
        """Return the feature columns in `columns`, preserving their order."""
        non_feature_columns = {
            self.key,
            self.label,
            *self.identifiers,
            *METADATA_COLUMNS,
        }
        return [name for name in columns if name not in non_feature_columns]


PAYMENT_ROLES = Roles()
