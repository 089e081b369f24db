"""Import sheet layouts: ordered (column, expression) lists plus written headers.

A layout fills fixed columns with source fields, constants, empty text and
NULL.  Column names are snake_case inside Spark; headers are applied only
when a sheet is written (dots in headers would read as struct access).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def blank() -> Column:
    """An empty-text cell."""
    return F.lit("")


def null_text() -> Column:
    """A NULL cell, typed as text."""
    return F.lit(None).cast("string")


def apply_template(df: DataFrame, layout: Sequence[tuple[str, Column]]) -> DataFrame:
    """One select filling the layout's columns in order."""
    return df.select(*[expr.alias(name) for name, expr in layout])


# Person sheet: column names in layout order, and the headers written for them.
PERSON_COLUMNS = (
    "first_name", "last_name", "party_number", "external_system_id",
    "organization_external_system_id", "organization_party_number", "update",
    "address_address_1", "address_city", "address_state", "address_postal_code",
    "address_address_2", "address_country", "address_county", "address_latitude",
    "address_longitude", "email", "function", "middle", "prefix", "suffix", "telephone",
    "tin", "title",
)
PERSON_HEADERS = (
    "First Name", "Last Name", "Party Number", "External System Id",
    "Organization External System Id", "Organization Party Number", "Update",
    "Address.Address 1", "Address.City", "Address.State", "Address.Postal Code",
    "Address.Address 2", "Address.Country", "Address.County", "Address.Latitude",
    "Address.Longitude", "Email", "Function", "Middle", "Prefix", "Suffix", "Telephone",
    "TIN", "Title",
)

# Organization sheet: column names in layout order, and the headers written for them.
ORGANIZATION_COLUMNS = (
    "class", "legal_name", "contact_first_name", "contact_last_name", "party_number",
    "external_system_id", "contact_external_system_id", "update", "address_address_1",
    "address_city", "address_state", "address_postal_code", "address_address_2",
    "address_country", "address_county", "address_latitude", "address_longitude",
    "business_type", "dba_name", "duns", "ein", "email", "function", "industry", "telephone",
)
ORGANIZATION_HEADERS = (
    "Class", "Legal Name", "Contact.First Name", "Contact.Last Name", "Party Number",
    "External System Id", "Contact.External System Id", "Update", "Address.Address 1",
    "Address.City", "Address.State", "Address.Postal Code", "Address.Address 2",
    "Address.Country", "Address.County", "Address.Latitude", "Address.Longitude",
    "Business Type", "DBA Name", "DUNS", "EIN", "Email", "Function", "Industry", "Telephone",
)

# Constant of both party sheets: the party's role.
PARTY_FUNCTION = "Owner|Buyer"
# Constant class of organization parties.
ORGANIZATION_CLASS = "External"
