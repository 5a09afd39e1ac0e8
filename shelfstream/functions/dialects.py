"""Normalize relaxed JSON from database shells and hand-written clients.

The text is rewritten token by token and never parsed into values, which preserves key order and numeric precision.
Tokens that cannot be normalized are left unchanged, so the result then fails strict JSON validation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfstream.functions.instants import parse_iso_timestamp
from shelfstream.functions.json_text import NUMBER_TOKEN, STRING_TOKEN

_WHITESPACE = r"[ \t\r\n]*+"
_STRING = rf"{STRING_TOKEN}|'(?:[^'\\]++|\\.)*+'"
_IDENTIFIER = r"[\p{L}_$][\p{L}\p{M}\p{Nd}_$]*+"
_CONSTRUCTOR_CALL = rf"(?:new[ \t\r\n]++)?(\w++){_WHITESPACE}\({_WHITESPACE}(?:(\d++){_WHITESPACE},{_WHITESPACE})?({_STRING}|{NUMBER_TOKEN}){_WHITESPACE}\)"
_TRAILING_COMMA = rf",{_WHITESPACE}[\]}}]"
# An opening bracket consumes a comma that follows it, so "[,]" is not accepted as an array.
_TOKEN = rf"(?s){_STRING}|{_CONSTRUCTOR_CALL}|{_IDENTIFIER}(?:{_WHITESPACE}:)?|{_TRAILING_COMMA}|[\[{{]{_WHITESPACE},?|[\s\d:.+-]++|."


def _fullmatch(token: Column, pattern: str) -> Column:
    return token.rlike(rf"(?s)\A(?:{pattern})\z")


def _to_double_quoted(literal: Column) -> Column:
    escaped = F.regexp_replace(
        F.substr(literal, F.lit(2), F.length(literal) - 2), r'(?s)\\(.)|(")', r"\\$1$2"
    )
    return F.concat(
        F.lit('"'), F.regexp_replace(escaped, r"(?s)\\(')|(\\.)", "$1$2"), F.lit('"')
    )


def _constructor_to_json(call: Column) -> Column:
    """Convert a shell constructor call to JSON, or null for an unknown name or invalid argument."""
    name, leading_arg, raw_arg = (
        F.regexp_extract(call, f"(?s){_CONSTRUCTOR_CALL}", group) for group in (1, 2, 3)
    )
    is_quoted = _fullmatch(raw_arg, _STRING)
    is_unary = leading_arg == ""
    argument = F.when(
        is_quoted, F.try_parse_json(_to_double_quoted(raw_arg)).cast("string")
    ).otherwise(raw_arg)
    integer_arg = F.when(_fullmatch(argument, r"-?(?:0|[1-9]\d*+)"), argument)
    is_long = integer_arg.try_cast("long").isNotNull()
    # Constructor name -> (argument check, JSON template). %1$s is the argument and %2$s the number preceding it.
    constructors = {
        "ObjectId": (
            is_unary & is_quoted & _fullmatch(argument, r"\p{XDigit}{24}"),
            '{"$oid":"%1$s"}',
        ),
        "ISODate": (
            is_unary & parse_iso_timestamp(argument).isNotNull(),
            '{"$date":"%1$s"}',
        ),
        "Date": (
            is_unary & ~is_quoted & call.startswith("new") & is_long,
            '{"$date":%1$s}',
        ),
        "NumberInt": (is_unary & integer_arg.try_cast("int").isNotNull(), " %1$s "),
        "NumberLong": (is_unary & is_long, '{"$numberLong":"%1$s"}'),
        "NumberDecimal": (
            is_unary & _fullmatch(argument, NUMBER_TOKEN),
            '{"$numberDecimal":"%1$s"}',
        ),
        "Timestamp": (
            ~is_unary & ~is_quoted & integer_arg.isNotNull(),
            '{"$timestamp":{"t":%2$s,"i":%1$s}}',
        ),
        "BinData": (
            ~is_unary & is_quoted & _fullmatch(argument, "[A-Za-z0-9+/=]*+"),
            '{"$binary":"%1$s","$type":%2$s}',
        ),
        "UUID": (
            is_unary & is_quoted & _fullmatch(argument, r"[\p{XDigit}-]{32,36}"),
            '{"$uuid":"%1$s"}',
        ),
    }
    template = F.coalesce(
        *[
            F.when((name == key) & is_valid, fmt)
            for key, (is_valid, fmt) in constructors.items()
        ]
    )
    return F.printf(
        template,
        F.when(name == "ObjectId", F.lower(argument)).otherwise(argument),
        leading_arg,
    )


def _normalize_token(token: Column) -> Column:
    return (
        F.when(_fullmatch(token, _STRING), _to_double_quoted(token))
        .when(token.endswith(")"), F.coalesce(_constructor_to_json(token), token))
        .when(_fullmatch(token, _TRAILING_COMMA), F.substr(token, F.lit(2)))
        .otherwise(
            F.regexp_replace(token, rf"\A({_IDENTIFIER})(?={_WHITESPACE}:)", '"$1"')
        )
    )


def tokenize_shell_json(text: Column) -> Column:
    """Split the text into tokens that concatenate back to the original."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def take_first_object(tokens: Column) -> Column:
    """Return the tokens up to and including the first object's closing brace."""

    def update_state(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.startswith("{").cast("int")
            - token.endswith("}").cast("int")
        )
        next_state = F.struct(
            state["count"] + 1, depth, token.endswith("}") & (depth == 0)
        )
        return F.when(state["closed"], state).otherwise(next_state.cast(state_schema))

    state_schema = "struct<count: int, depth: int, closed: boolean>"
    return F.slice(
        tokens,
        1,
        F.aggregate(tokens, F.expr("(0, 0, false)").cast(state_schema), update_state)[
            "count"
        ],
    )


def to_strict_json(tokens: Column) -> Column:
    """Normalize the tokens to strict JSON syntax and join them. The caller must validate the result."""
    return F.array_join(F.transform(tokens, _normalize_token), "")


def detect_dialects(tokens: Column, used: Column) -> Column:
    """List the non-standard JSON features in a text, given all its tokens and those of its first object (`used`)."""
    trailing_tokens = F.slice(tokens, F.size(used) + 1, F.size(tokens))
    dialect_checks = {
        "bare_keys": F.exists(
            used, lambda token: _fullmatch(token, f"{_IDENTIFIER}{_WHITESPACE}:")
        ),
        "shell_constructors": F.exists(used, lambda token: token.endswith(")")),
        "single_quotes": F.exists(
            used, lambda token: token.rlike(r"""\A(?:'|"(?:[^\\]++|\\[^'])*+\\')""")
        ),
        "trailing_commas": F.exists(
            used, lambda token: _fullmatch(token, _TRAILING_COMMA)
        ),
        "trailing_text": F.exists(
            trailing_tokens, lambda token: ~_fullmatch(token, _WHITESPACE)
        ),
    }
    return F.array_compact(
        F.array(*[F.when(is_used, name) for name, is_used in dialect_checks.items()])
    )
