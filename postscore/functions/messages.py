"""JSON encoding and decoding of post messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import PARSED_FIELDS, SENT_MESSAGE

# Numbers that a message may carry; a value of another type counts as missing.
_SENT_NUMBERS = {"upvotes": T.IntegerType(), "created_utc": T.DoubleType()}
_MESSAGE = T.StructType(
    [T.StructField(n, T.StringType()) for n in PARSED_FIELDS] + [T.StructField(f"sent_{n}", t) for n, t in _SENT_NUMBERS.items()]
)
_WIRE = T.StructType([T.StructField(f.name.removeprefix("sent_"), f.dataType) for f in _MESSAGE])
# Enough to read a message for, when only its form matters.
_FORM = T.StructType([T.StructField("m", T.StructType([T.StructField("id", T.StringType())]))])
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode(*cols: str) -> Column:
    """UTF-8 JSON bytes of the named columns, null fields written as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")


def decoded_struct(value: Column) -> Column:
    """Parse a message value into the eight string fields, the numbers ``sent_*``, and a corrupt flag.

    A null value, invalid UTF-8, malformed JSON, or JSON that is not one object
    gives all fields null and ``corrupt`` true.
    """
    # The parser ignores what follows a complete value. Inside an array that is
    # itself inside an object, a second value or stray text is an error instead.
    # A value that closes this wrapper itself breaks the other one, an object inside an array.
    text = F.when(F.is_valid_utf8(value), value.cast("string"))
    held = T.StructType([T.StructField("m", T.ArrayType(_WIRE))])
    found = F.from_json(F.concat(F.lit('{"m":['), text, F.lit("]}")), held, _STRICT).getField("m")
    form = F.from_json(F.concat(F.lit('[{"m":'), text, F.lit("}]")), T.ArrayType(_FORM), _STRICT)
    message = F.when((F.size(found) == 1) & (F.size(form) == 1), F.get(found, 0))
    fields = [message.getField(w.name).alias(m.name) for w, m in zip(_WIRE, _MESSAGE, strict=True)]
    return F.struct(*fields, message.isNull().alias("corrupt"))


SENT_FIELDS = [f.name for f in SENT_MESSAGE.fields]
