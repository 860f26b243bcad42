"""The play feed's wire format: decoding with validation, and encoding.

A feed message is one JSON object with ``timestamp`` (UTC text,
yyyy-MM-dd_HH:mm:ss), ``epoch_timestamp``, ``player_id``, ``player_name``,
``position``, ``yards`` and ``touchdown``. Each field is parsed as a VARIANT
so the JSON type of every value is known after one pass of the JVM parser:
a yards of ``7.0`` or ``NaN`` is told apart from ``7``, and a name that is a
number from one that is text.

Every record gets a ``reason``: null for a valid play, else the first of

* ``unparsed``: the value is null, empty, or not one complete JSON object
  (text after the closing brace included);
* ``missing_field``: player_id, player_name, position, timestamp absent,
  null or not a JSON string, or yards absent or null;
* ``bad_yards``: yards is not a JSON integer that fits an INT;
* ``bad_time``: timestamp is not zero-padded yyyy-MM-dd_HH:mm:ss.
"""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridiron.functions.routing import routing_key_bytes
from gridiron.functions.timeutil import format_play_time, parse_play_time

CORRUPT = "_corrupt_record"
MESSAGE_FIELDS = ("timestamp", "epoch_timestamp", "player_id", "player_name",
                  "position", "yards", "touchdown")
MESSAGE_SCHEMA = ", ".join(f"{name} VARIANT" for name in MESSAGE_FIELDS) + f", {CORRUPT} STRING"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}

# A message just as senders write it: these fields in this order, texts with few escapes, whole numbers that fit.
# Its fields need no check of their types. Any other message takes the general way, with the same result.
_TEXT = r'''"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})[^"\\\x00-\x1F]*+){0,20}+"'''
_NUMBER = "(?:0|-?[1-9][0-9]{0,8})"
_PLAIN_FIELDS = (("timestamp", _TEXT, "STRING"), ("epoch_timestamp", "(?:0|-?[1-9][0-9]{0,17})", "BIGINT"), ("player_id", _TEXT, "STRING"),
                 ("player_name", _TEXT, "STRING"), ("position", _TEXT, "STRING"), ("yards", _NUMBER, "INT"))
PLAIN_MESSAGE = r"\A\{" + ", ?".join(f'"{name}": ?{text}' for name, text, _ in _PLAIN_FIELDS) + rf'(?:, ?"touchdown": ?{_NUMBER})?\}}\z'
PLAIN_SCHEMA = ", ".join(f"{name} {kind}" for name, _, kind in _PLAIN_FIELDS) + ", touchdown INT"

# The same form for whole columns, with a time that exists (29 February is left to the general way). What follows the
# player's id is matched once per different text.
_CHARS = r'(?:[^"\\\x00-\x1F]|\\[^\x00-\x1F])*'
_PLAY_HEAD = (r'\A\{"timestamp": ?"(?P<timestamp>[0-9_:-]*)", ?"epoch_timestamp": ?(?P<epoch_sent>0|-?[1-9][0-9]{0,17}), ?'
              rf'"player_id": ?"(?P<player_id>{_CHARS})", ?(?P<rest>"player_name".*)\z')
_PLAY_REST = (rf'\A"player_name": ?"(?P<player_name>{_CHARS})", ?"position": ?"(?P<position>{_CHARS})", ?"yards": ?(?P<yards>{_NUMBER[3:-1]})'
              rf'(?:, ?"touchdown": ?(?P<touchdown>{_NUMBER[3:-1]}))?(?:, ?"producer": ?"[^"\\\x00-\x1F]*")?\}}\z')
_PLAY_TIME = (r"\A[1-9][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
              r"_(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
PLAIN_PLAY = "play_ts TIMESTAMP, player_id STRING, player_name STRING, position STRING, yards INT, touchdown INT, epoch_sent BIGINT"

# Reasons a feed record is not a play, in the order they are tested.
UNPARSED = "unparsed"
MISSING_FIELD = "missing_field"
BAD_YARDS = "bad_yards"
BAD_TIME = "bad_time"
REASONS = (UNPARSED, MISSING_FIELD, BAD_YARDS, BAD_TIME)
BAD_PRICE = "bad_price"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Columns of a decoded play.
PLAY_COLUMNS = ("seq", "play_ts", "player_id", "player_name", "position", "yards", "touchdown")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def _is_integer(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).isin(*_INTEGER_TYPES), F.lit(False))


def parse_message(value: Column | str = "value") -> Column:
    """Parse a message into a struct of VARIANT fields plus the corrupt-record text."""
    return F.from_json(_col(value), MESSAGE_SCHEMA, JSON_OPTIONS)


def parse_either(value: Column | str = "value") -> Column:
    """A struct with the fields of a message in the plain form as ``plain``, or else with ``parse_message`` as ``general``."""
    value = _col(value)
    plain, general = F.from_json(value, PLAIN_SCHEMA), parse_message(value)
    return (F.when(value.rlike(PLAIN_MESSAGE), F.struct(plain.alias("plain"), F.when(F.lit(False), general).alias("general")))
            .otherwise(F.struct(F.when(F.lit(False), plain).alias("plain"), general.alias("general"))))


def _unescaped(texts: pa.Array) -> pa.Array:
    """JSON texts without their quotes as the text they stand for; null if one stands for none."""

    def text(escaped: str) -> str | None:
        try:
            plain = json.loads(f'"{escaped}"')
            plain.encode()  # fails for half a character
            return plain
        except ValueError:
            return None

    if not pc.any(pc.match_substring(texts, "\\")).as_py():
        return texts
    coded = texts.dictionary_encode()
    return pa.array([text(escaped) for escaped in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


def plain_plays(values: pa.Array) -> pa.StructArray:
    """The fields (``PLAIN_PLAY``) of valid plays in the senders' own form; null for every other message."""
    head = pc.extract_regex(values, _PLAY_HEAD)
    times, rests = (pc.struct_field(head, name).dictionary_encode() for name in ("timestamp", "rest"))
    time = pc.if_else(pc.match_substring_regex(times.dictionary, _PLAY_TIME), pc.replace_substring(times.dictionary, "_", " "), None)
    rest = pc.extract_regex(rests.dictionary, _PLAY_REST)
    touchdown = pc.struct_field(rest, "touchdown")
    fields = [time.cast(pa.timestamp("us")).cast(pa.timestamp("us", "UTC")).take(times.indices), _unescaped(pc.struct_field(head, "player_id")),
              *[column.take(rests.indices) for column in (
                  _unescaped(pc.struct_field(rest, "player_name")), _unescaped(pc.struct_field(rest, "position")),
                  pc.struct_field(rest, "yards").cast(pa.int32()), pc.if_else(pc.equal(touchdown, ""), "0", touchdown).cast(pa.int32()))],
              pc.struct_field(head, "epoch_sent").cast(pa.int64())]
    faulty = pc.is_null(fields[0])
    for field in fields[1:]:
        faulty = pc.or_(faulty, pc.is_null(field))
    names = [column.split()[0] for column in PLAIN_PLAY.split(", ")]
    return pa.StructArray.from_arrays(fields, names, mask=faulty)


def is_one_object(value: Column) -> Column:
    """Whether a value that begins with a JSON object holds nothing else.

    The parser stops after the first complete object. Where the first closing
    brace is also the last character, nothing can follow. Other values are
    parsed again as the only element of an array and as the only field of an
    object; text that follows breaks at least one of the two.
    """
    text = F.rtrim(value, F.lit(" \t\r\n"))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<variant>", options)
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v variant", options)
    return (F.when(~F.endswith(text, F.lit("}")), F.lit(False))
            .when(F.instr(text, "}") == F.length(text), F.lit(True))
            .otherwise(F.coalesce(F.size(in_array) == 1, F.lit(False)) & in_object["v"].isNotNull()))


def decoded_fields(value: Column | str = "value", parsed: Column | None = None) -> dict[str, Column]:
    """Typed fields and the reject reason of each message, as named columns.

    ``parsed`` is the message already parsed by :func:`parse_either`, if the
    caller has it. Text is returned as stored: no trimming, case change or
    normalisation.
    """
    value = _col(value)
    parsed = parse_either(value) if parsed is None else parsed
    plain, msg = parsed["plain"], parsed["general"]
    is_plain = plain.isNotNull()

    def either(name: str, general: Column) -> Column:
        return F.when(is_plain, plain[name]).otherwise(general)

    player_id, player_name, position = msg["player_id"], msg["player_name"], msg["position"]
    yards, touchdown, stamp = msg["yards"], msg["touchdown"], msg["timestamp"]
    epoch = msg["epoch_timestamp"]

    stamp_text = either("timestamp", F.try_variant_get(stamp, "$", "string"))
    play_ts = parse_play_time(stamp_text)
    yards_int = F.when(_is_integer(yards), F.try_variant_get(yards, "$", "int"))
    yards_present = yards.isNotNull() & (F.schema_of_variant(yards) != F.lit("VOID"))

    one_object = is_one_object(value)
    unparsed = value.isNull() | msg.isNull() | msg[CORRUPT].isNotNull() | ~F.coalesce(one_object, F.lit(False))
    play_fields_ok = (_is_string(player_id) & _is_string(player_name) & _is_string(position)
                      & F.coalesce(yards_present, F.lit(False)))
    reason = (F.when(is_plain, F.when(play_ts.isNull(), F.lit(BAD_TIME)))
              .when(unparsed, F.lit(UNPARSED))
              .when(~(play_fields_ok & _is_string(stamp)), F.lit(MISSING_FIELD))
              .when(yards_int.isNull(), F.lit(BAD_YARDS))
              .when(play_ts.isNull(), F.lit(BAD_TIME)))
    # The same checks with the timestamp field ignored altogether, for
    # windows on arrival time.
    reason_untimed = (F.when(is_plain, F.lit(None))
                      .when(unparsed, F.lit(UNPARSED))
                      .when(~play_fields_ok, F.lit(MISSING_FIELD))
                      .when(yards_int.isNull(), F.lit(BAD_YARDS)))
    return {
        "reason": reason,
        "reason_untimed": reason_untimed,
        "play_ts": play_ts,
        "player_id": either("player_id", F.try_variant_get(player_id, "$", "string")),
        "player_name": either("player_name", F.try_variant_get(player_name, "$", "string")),
        "position": either("position", F.try_variant_get(position, "$", "string")),
        "yards": either("yards", yards_int),
        "touchdown": F.coalesce(either("touchdown", F.when(_is_integer(touchdown), F.try_variant_get(touchdown, "$", "int"))),
                                F.lit(0)),
        "epoch_sent": either("epoch_timestamp", F.when(_is_integer(epoch), F.try_variant_get(epoch, "$", "bigint"))),
    }


def decoded_price(line: Column | str = "line") -> dict[str, Column]:
    """Name and price of a price file's line, and the reason why it has none.

    Name and price are null unless the line is one JSON object with a text name
    and an integer price. The reason is null for such a line, else ``unparsed``,
    ``missing_field`` or ``bad_price``.
    """
    line = _col(line)
    parsed = F.from_json(line, f"player_name VARIANT, price VARIANT, {CORRUPT} STRING", JSON_OPTIONS)
    name, price = parsed["player_name"], parsed["price"]
    parses = F.coalesce(is_one_object(line), F.lit(False)) & parsed.isNotNull() & parsed[CORRUPT].isNull()
    price_present = F.coalesce(F.schema_of_variant(price) != F.lit("VOID"), F.lit(False))
    reason = (F.when(~parses, F.lit(UNPARSED))
              .when(~(_is_string(name) & price_present), F.lit(MISSING_FIELD))
              .when(~_is_integer(price), F.lit(BAD_PRICE)))
    return {"player_name": F.when(reason.isNull(), F.try_variant_get(name, "$", "string")),
            "price": F.when(reason.isNull(), F.try_variant_get(price, "$", "bigint")),
            "reason": reason}


def encode_value(play_ts: Column | str = "play_ts", player_id: Column | str = "player_id",
                 player_name: Column | str = "player_name", position: Column | str = "position",
                 yards: Column | str = "yards", touchdown: Column | str = "touchdown") -> Column:
    """One play as the sender's JSON message (true Unix seconds in epoch_timestamp)."""
    play_ts = _col(play_ts)
    return F.to_json(F.struct(
        format_play_time(play_ts).alias("timestamp"),
        F.unix_seconds(play_ts).alias("epoch_timestamp"),
        _col(player_id).alias("player_id"),
        _col(player_name).alias("player_name"),
        _col(position).alias("position"),
        _col(yards).alias("yards"),
        _col(touchdown).alias("touchdown"),
    ))


def encode_key(position: Column | str = "position") -> Column:
    """The message key: position as UTF-8 bytes, QB sent as QA."""
    return routing_key_bytes(position)
