"""The brand event schema and the flattened column names of its fields."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
BOOLEAN = BooleanType()
INT = IntegerType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Event fields and their types, in serialization order.
EVENT_SCHEMA = record(
    eventMetadata=record(
        eventId=STRING,
        eventType=STRING,
        eventVersion=STRING,
        eventTimestamp=TIMESTAMP,
        sourceSystem=STRING,
        initiatedBy=STRING,
        environment=STRING,
    ),
    brand=record(
        brandId=STRING,
        enterpriseBrandCode=STRING,
        displayName=STRING,
        legalName=STRING,
        brandCategory=STRING,
        ownershipType=STRING,
        status=STRING,
        isExclusive=BOOLEAN,
        isCustomFitSupported=BOOLEAN,
        businessPriority=INT,
        qualityRating=DOUBLE,
        lifecycle=record(
            introducedDate=STRING, lastReviewedDate=STRING, sunsetPlanned=BOOLEAN
        ),
        segments=STRING_ARRAY,
        supportedMarkets=ArrayType(
            record(country=STRING, currency=STRING, channels=STRING_ARRAY)
        ),
        fitCapabilities=record(
            supportsMadeToMeasure=BOOLEAN,
            supportsAlterations=BOOLEAN,
            standardFitTypes=STRING_ARRAY,
        ),
        compliance=record(
            taxCategory=STRING, countryOfOrigin=STRING, certifications=STRING_ARRAY
        ),
        localization=MapType(STRING, record(marketingName=STRING, tagline=STRING)),
        digitalAssets=record(
            logo=record(url=STRING, format=STRING),
            brandGallery=ArrayType(
                record(assetType=STRING, url=STRING, resolution=STRING)
            ),
        ),
        operationalAttributes=record(
            averageAlterationTimeDays=INT,
            storeCount=INT,
            onlineOnlySkuPercentage=DOUBLE,
            madeToOrderEnabled=BOOLEAN,
        ),
    ),
    processingContext=record(
        traceId=STRING, correlationId=STRING, retryCount=INT, isReplay=BOOLEAN
    ),
)


class Field(NamedTuple):
    """A leaf field (scalar, array or map) of the event schema, with its path."""

    path: tuple[str, ...]
    data_type: DataType

    @property
    def column(self) -> str:
        """The field name in snake_case. Logo fields are prefixed because their names are too generic."""
        keys = self.path[-2:] if self.path[-2] == "logo" else self.path[-1:]
        return re.sub(r"(?=[A-Z])", "_", "_".join(keys)).lower()


def _fields(struct: StructType, parent_path: tuple[str, ...] = ()) -> Iterator[Field]:
    for field in struct:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield from _fields(field.dataType, path)
        else:
            yield Field(path, field.dataType)


FIELDS = {field.column: field for field in _fields(EVENT_SCHEMA)}
SCALAR_FIELDS = [
    name
    for name, field in FIELDS.items()
    if not isinstance(field.data_type, (ArrayType, MapType))
]
