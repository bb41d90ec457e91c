"""The three coded attributes of a trip and their built-in labels."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import StructType

from flagfall.schemas import INT, STRING, schema


@dataclass(frozen=True)
class CodeSet:
    """A code-to-label lookup. ``key`` is the join key between the fact table and the dimension."""

    name: str
    key: str
    label: str
    members: Mapping[int, str]

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def schema(self) -> StructType:
        return schema(**{self.key: INT, self.label: STRING}, required=[self.key])


# Codes and labels from the published trip record data dictionary.
VENDORS = CodeSet(
    "vendor",
    key="vendor_id",
    label="vendor_name",
    members={
        1: "Creative Mobile Technologies, LLC",
        2: "Curb Mobility, LLC",
        6: "Myle Technologies Inc",
        7: "Helix",
    },
)
PAYMENT_TYPES = CodeSet(
    "payment_type",
    key="payment_type_id",
    label="payment_type_desc",
    members={
        0: "Flex Fare trip",
        1: "Credit card",
        2: "Cash",
        3: "No charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided trip",
    },
)
RATE_CODES = CodeSet(
    "rate_code",
    key="rate_code_id",
    label="rate_code_desc",
    members={
        1: "Standard rate",
        2: "JFK",
        3: "Newark",
        4: "Nassau or Westchester",
        5: "Negotiated fare",
        6: "Group ride",
        99: "Null/unknown",
    },
)
CODE_SETS = (VENDORS, PAYMENT_TYPES, RATE_CODES)

CARD_PAYMENT = 1
STANDARD_RATE = 1
