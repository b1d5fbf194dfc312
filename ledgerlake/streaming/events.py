"""Purchase messages: JSON text in a message value.

Decoding is permissive, like a consumer that must never stop on a bad message:
fields are taken by exact name; a missing field, a JSON null or a value of the
wrong JSON type yields null for that field only; a null value or a text that is
not one complete JSON object yields nine nulls. The same rules decide which
messages are set aside in quarantine.

Spark's JSON functions ignore what follows the first complete value. Each message
is therefore set into a larger object, before a field named after the message's own
digest. Exactly these two fields must be found there: text that adds fields,
closes the object early or goes on after its end can't also name its digest. The
two text fields are parsed as VARIANT so that their JSON
type can be checked (Spark would otherwise turn a number into text); the
corrupt-record column flags malformed text and numeric fields of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import PURCHASE_EVENT

TEXT_FIELDS = [f.name for f in PURCHASE_EVENT.fields if isinstance(f.dataType, T.StringType)]
EVENT_FIELDS = [f.name for f in PURCHASE_EVENT.fields]
_CORRUPT = "_corrupt_record"

_MESSAGE = "_message"

_PARSE_SCHEMA = T.StructType([
    T.StructField(_MESSAGE, T.StructType(
        [T.StructField(f.name, T.VariantType() if f.name in TEXT_FIELDS else f.dataType)
         for f in PURCHASE_EVENT.fields])),
    T.StructField(_CORRUPT, T.StringType())])
_STRICT = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE",
           "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def message_text(value: Column) -> Column:
    """The message value read as UTF-8 text."""
    return value.cast("string")


def with_parsed(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_json``, the parsed message for the functions below; null for a message
    with anything before or after one JSON value."""
    text = message_text(F.col(value))
    digest = F.sha2(text, 256)
    framed = F.concat(F.lit(f'{{"{_MESSAGE}":'), text, F.lit(',"'), digest, F.lit('":0}'))
    alone = F.json_object_keys(framed) == F.array(F.lit(_MESSAGE), digest)
    return messages.withColumn("_json", F.when(alone, F.from_json(framed, _PARSE_SCHEMA, _STRICT)))


def _is_object() -> Column:
    """The message is one complete JSON object with nothing around it."""
    return F.col("_json")[_MESSAGE].isNotNull()


def _json_type(v: Column) -> Column:
    """Type name of a VARIANT value ('STRING', 'BIGINT', 'VOID' for null, ...)."""
    return F.call_function("schema_of_variant", v)


def decoded_fields() -> list[Column]:
    """The nine typed invoice fields of a table with parsed messages."""
    out = []
    for f in PURCHASE_EVENT.fields:
        value = F.col("_json")[_MESSAGE][f.name]
        if f.name in TEXT_FIELDS:
            value = F.when(_json_type(value) == "STRING",
                           F.call_function("variant_get", value, F.lit("$"), F.lit("string")))
        out.append(F.when(_is_object(), value).cast(f.dataType).alias(f.name))
    return out


def decode_purchase_events(messages: DataFrame, value: str = "value") -> DataFrame:
    """Nine typed invoice fields per message; message metadata is dropped."""
    return with_parsed(messages, value).select(*decoded_fields())


def is_bad_message() -> Column:
    """Whether a parsed message is null, not one complete JSON object, or has a
    field of the wrong JSON type (wrongly cased, missing and extra fields are fine)."""
    bad = ~_is_object() | F.col("_json")[_CORRUPT].isNotNull()
    for f in TEXT_FIELDS:
        bad = bad | F.coalesce(~_json_type(F.col("_json")[_MESSAGE][f]).isin("STRING", "VOID"), F.lit(False))
    return bad


def mark_bad_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_bad``, see :func:`is_bad_message`."""
    return with_parsed(messages, value).withColumn("_bad", is_bad_message()).drop("_json")


def purchase_events_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded cleanly, with their position and raw text."""
    return (mark_bad_messages(messages).where("_bad")
            .select("topic", "partition", "offset", "timestamp",
                    message_text(F.col("value")).alias("raw")))


def late_purchase_events(messages: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Messages that arrived more than ``max_lag_days`` after their invoice date."""
    decoded = with_parsed(messages).select("topic", "partition", "offset", "timestamp",
                                           *decoded_fields())
    invoice_day = F.try_to_date(F.col("fechaProv"), "yyyy-MM-dd")
    return (decoded.select("topic", "partition", "offset", "idcompra",
                           invoice_day.alias("fecha_factura"), F.col("timestamp").alias("arrival"))
            .withColumn("lag_days", F.datediff(F.to_date("arrival"), F.col("fecha_factura")))
            .where(F.col("lag_days") > max_lag_days))


def purchase_event_values(compra: DataFrame) -> DataFrame:
    """One JSON message value per invoice row, in the format the stream reads.

    Amounts are written as JSON numbers equal to the decimal amounts, the date
    as ``yyyy-MM-dd`` text; null columns are left out; non-ASCII text is kept.
    """
    payload = F.struct(F.col("idcompra"), F.col("idPuntoVenta"), F.col("nitProv"),
                       F.col("razonSocialProv"), F.col("numfact"),
                       F.date_format("fechaProv", "yyyy-MM-dd").alias("fechaProv"),
                       F.col("totalFact"), F.col("importeNeto"), F.col("creditoFiscal"))
    return compra.select(F.to_json(payload).alias("value"))
