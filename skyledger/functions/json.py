"""Strict JSON parsing: exactly one value in standard syntax; duplicate keys keep the last value.

Parsed values are emitted through a single-row generator. Spark does not push filters below a
generator, so filtering on the result never parses the JSON a second time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

_FROM_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', '_damaged')"
)


def with_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant column ``output_col``, using null for invalid JSON."""
    parsed = df.selectExpr("*", f"{_parse_to_singleton(json_col)} AS _parsed")
    return parsed.selectExpr(
        "* EXCEPT (_parsed)", f"explode_outer(_parsed) AS {output_col}"
    )


def with_json_numbers(
    df: DataFrame, json_col: str, keys: Mapping[str, str]
) -> DataFrame:
    """Add a double column per entry of ``keys``, which maps column names to top-level JSON keys.

    A column is null unless ``json_col`` is valid JSON with a number under exactly that key.
    """
    # An object cannot have trailing content if the string ends at its first closing brace.
    first_brace_pos = f"octet_length(substring_index({json_col}, '}}', 1)) + 1"
    return _with_json_fields(
        df,
        json_col,
        schema=", ".join(f"`{key}` DOUBLE" for key in keys.values()),
        is_one_value=f"{first_brace_pos} = octet_length({json_col})",
        quick={name: f"_quick.`{key}`" for name, key in keys.items()},
        strict={
            name: json_number(json_member("_value", key)) for name, key in keys.items()
        },
    )


def with_json_arrays(
    df: DataFrame, json_col: str, parent_key: str, element_types: Mapping[str, str]
) -> DataFrame:
    """Extract arrays from the JSON object under ``parent_key``, adding one column per array.

    ``element_types`` maps each array's key to 'STRING' or 'DOUBLE'. A column is null unless
    ``json_col`` is valid JSON containing that array. Non-numeric elements in an array of doubles
    become null.
    """

    def extract_array(key: str, element_type: str) -> str:
        array = json_member(json_member("_value", parent_key), key)
        cast_expr = (
            json_number("item") if element_type == "DOUBLE" else "CAST(item AS STRING)"
        )
        return f"transform(try_cast({array} AS ARRAY<VARIANT>), item -> {cast_expr})"

    fields_ddl = ", ".join(
        f"`{key}`: ARRAY<{element_type}>" for key, element_type in element_types.items()
    )
    return _with_json_fields(
        df,
        json_col,
        schema=f"`{parent_key}` STRUCT<{fields_ddl}>",
        is_one_value=f"{_parse_to_singleton(json_col)}[0] IS NOT NULL",
        quick={key: f"_quick.`{parent_key}`.`{key}`" for key in element_types},
        strict={
            key: extract_array(key, element_type)
            for key, element_type in element_types.items()
        },
    )


def json_member(value: str, key: str) -> str:
    """Extract the JSON object member with exactly this key, or SQL null if it is missing."""
    return f"try_variant_get({value}, '$[\"{key}\"]')"


def json_type(value: str) -> str:
    """Build an expression for the JSON type of ``value``, propagating SQL nulls.

    The type is one of 'object', 'array', 'string', 'boolean', 'null' or 'number'.
    """
    # Keyed by the first two letters of the variant's type, such as DECIMAL(3,1) or VOID.
    type_names = (
        "map('OB', 'object', 'AR', 'array', 'ST', 'string', 'BO', 'boolean', 'VO', 'null',"
        " 'BI', 'number', 'DE', 'number', 'DO', 'number')"
    )
    return f"{type_names}[left(schema_of_variant({value}), 2)]"


def json_number(value: str) -> str:
    """Cast a JSON number to double. Anything else is null, including quoted numbers and booleans."""
    return f"IF({json_type(value)} = 'number', try_cast({value} AS DOUBLE), NULL)"


def pack_payload(columns: Sequence[str]) -> str:
    """Serialize numeric columns to a JSON object string, including null fields."""
    json_expr = (
        f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"
    )
    # Spark serializes infinities as strings; an overflowing literal keeps them numeric.
    return f"""replace(replace({json_expr}, '"Infinity"', '1e999'), '"-Infinity"', '-1e999')"""


def _with_json_fields(
    df: DataFrame,
    json_col: str,
    schema: str,
    is_one_value: str,
    quick: Mapping[str, str],
    strict: Mapping[str, str],
) -> DataFrame:
    """Add the ``quick`` fields where ``from_json`` is reliable, falling back to ``strict``.

    The fast path, ``from_json`` into ``_quick``, is much faster than extracting variant fields.
    However, it returns partial results for corrupt records and ignores trailing content, which
    ``is_one_value`` must rule out. The few remaining rows are reparsed into the variant ``_value``.
    """

    def build_struct(fields: Mapping[str, str]) -> str:
        return f"struct({', '.join(f'{value} AS `{name}`' for name, value in fields.items())})"

    fallback_expr = f"transform({_parse_to_singleton(json_col)}, _value -> {build_struct(strict)})[0]"
    fields_expr = f"IF(_quick._damaged IS NULL AND {is_one_value}, {build_struct(quick)}, {fallback_expr})"
    from_json_expr = (
        f"from_json({json_col}, '{schema}, _damaged STRING', {_FROM_JSON_OPTIONS})"
    )
    return (
        df.selectExpr("*", f"{from_json_expr} AS _quick")
        .selectExpr("* EXCEPT (_quick)", f"{fields_expr} AS _fields")
        .selectExpr("* EXCEPT (_fields)", "inline(array(_fields))")
    )


def _parse_to_singleton(json_col: str) -> str:
    """Parse ``json_col`` into a single-element variant array, with a null element if invalid.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content,
    the input is wrapped in a JSON array with its own hash as a sentinel second element. The parser
    only finds the hash at that position if the input was exactly one value.
    """
    wrapped = f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    hash_matches = f"try_variant_get(_pair, '$[1]', 'bigint') = xxhash64({json_col})"
    return f"transform(array({wrapped}), _pair -> IF({hash_matches}, variant_get(_pair, '$[0]'), NULL))"
