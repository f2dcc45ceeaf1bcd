"""Status codes and labels used by the exports and the status-history merge."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docmigrate.functions.payload import json_type, once

# The fixed status codes of the grant service, as written into status
# histories: code -> document name.
STATUS_CODES = {
    1: "AGREED",
    2: "WITHDRAWN",
    3: "DATA_INPUTTED",
    4: "CLAIMED",
    5: "IN_CHECK",
    6: "ACCEPTED",
    7: "NOT_AGREED",
    8: "PAID",
    9: "READY_TO_PAY",
    10: "REJECTED",
    11: "ON_HOLD",
    12: "RECOMMENDED_TO_PAY",
    13: "RECOMMENDED_TO_REJECT",
    14: "AUTHORISED",
    15: "SENT_TO_FINANCE",
    16: "PAYMENT_HELD",
}


def normalize_label(label: Column) -> Column:
    """Document form of a status label: upper case, every space an underscore."""
    return F.upper(F.replace(label, F.lit(" "), F.lit("_")))


def recode_claim_type(claim_type: Column) -> Column:
    """'E' -> FOLLOW_UP; anything else, null included -> REVIEW."""
    return F.when(claim_type.eqNullSafe(F.lit("E")), F.lit("FOLLOW_UP")).otherwise(
        F.lit("REVIEW")
    )


def status_code_map() -> Column:
    """Literal map from status code to its document name."""
    entries = []
    for code, name in sorted(STATUS_CODES.items()):
        entries += [F.lit(code), F.lit(name)]
    return F.create_map(*entries)


def integral_json_number(value: Column) -> Column:
    """An int from a Variant that is a JSON number equal to an integer, else null.

    Text such as "5", fractions such as 5.5, booleans and JSON null give null;
    5.0 gives 5.
    """
    # A number such as 1e-30 is a whole decimal only because it was rounded.
    whole = once(F.try_variant_get(value, "$", "double"), lambda number: number == F.rint(number))
    as_int = once(
        F.try_variant_get(value, "$", "decimal(38,28)"),
        lambda number: F.when(
            (number == F.floor(number)) & number.between(F.lit(-2147483648), F.lit(2147483647)), number.cast("int")
        ),
    )
    return F.when((json_type(value) == F.lit("number")) & whole, as_int)


def decode_status(code: Column) -> Column:
    """Name of a status code 1-16; any other value, or null, has no name."""
    return F.try_element_at(status_code_map(), code)
