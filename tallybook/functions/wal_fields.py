"""SQL expressions that read the fields of a PostgreSQL logical replication message.

They operate on the binary column ``payload``. Positions are 1-based. A truncated or malformed
message never raises an error: positions become null or point past the end instead.
"""

# The PostgreSQL epoch (2000-01-01) in microseconds since the Unix epoch.
POSTGRES_EPOCH_MICROS = 946_684_800_000_000


def read_char(position: str | int) -> str:
    """Read the one-byte tag or marker at ``position``; empty if past the end."""
    return f"string(substring(payload, {position}, 1))"


def read_uint(position: str | int, size: int) -> str:
    """Read an unsigned big-endian integer of ``size`` bytes at ``position``."""
    return (
        f"try_cast(conv(hex(substring(payload, {position}, {size})), 16, 10) AS BIGINT)"
    )


def read_timestamp(position: int) -> str:
    """Read the timestamp at ``position``."""
    return (
        f"timestamp_micros(try_add({read_uint(position, 8)}, {POSTGRES_EPOCH_MICROS}))"
    )


def read_text(start: str, end: str) -> str:
    """Read UTF-8 text from ``start`` (inclusive) to ``end`` (exclusive)."""
    return f"make_valid_utf8(string(substring(payload, {start}, ({end}) - ({start}))))"


def skip_cstring(position: str) -> str:
    """Return the position after the null-terminated string that starts at ``position``."""
    return f"(nullif(locate(chr(0), decode(payload, 'ISO-8859-1'), {position}), 0) + 1)"


def column_offsets(position: str) -> str:
    """Return the start offset of each column definition at ``position``, plus the end offset.

    A definition consists of a key flag, a name, a type OID and a type modifier. A truncated one
    ends the list with an offset past the end of the message.
    """
    last_offset = "element_at(seen, -1)"
    past_end = "octet_length(payload) + 2"
    next_offset = f"least({skip_cstring(f'{last_offset} + 1')} + 8, {past_end})"
    return f"""aggregate(
        array_repeat(0, int({read_uint(position, 2)})),
        array({position} + 2),
        (seen, unused) -> IF({last_offset} < {past_end}, concat(seen, array({next_offset})), seen)
    )"""
