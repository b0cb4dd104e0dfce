"""Column expressions for IPv4 addresses and CIDR blocks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    split,
    substring_index,
    when,
)

from footfall.functions.numbers import bit_mask

ADDRESS_BITS = 32

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ADDRESS = r"\.".join([_OCTET] * 4)
_PREFIX_LENGTH = r"(?:3[0-2]|[12]?\d)"


def unmask_ip(ip: Column) -> Column:
    """Replace the masked last octet of a client IP with zero: ``10.1.2.abc`` becomes ``10.1.2.0``.

    The replacement is positional, so an IP without a three-character mask may become invalid.
    """
    return concat(left(ip, length(ip) - 4), lit(".0"))


def is_valid_ipv4(address: Column) -> Column:
    """Check whether a string is a dotted-decimal IPv4 address without leading zeros."""
    return address.rlike(rf"^{_ADDRESS}\z")


def address_number(address: Column, is_valid: Column | None = None) -> Column:
    """Convert an IPv4 address to an integer from 0 to 4294967295, or null if it is invalid.

    Pass ``is_valid`` to reuse an existing validation result.
    """
    valid_address = when(
        is_valid_ipv4(address) if is_valid is None else is_valid, address
    )
    octets = split(valid_address, r"\.").cast("array<bigint>")
    return ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]


def prefix_length(network: Column) -> Column:
    """Return the prefix length of a CIDR block such as ``10.1.0.0/16``, or null if it is malformed."""
    is_valid_cidr = network.rlike(rf"^{_ADDRESS}/{_PREFIX_LENGTH}\z")
    return when(is_valid_cidr, substring_index(network, "/", -1).cast("int"))


def block_size(prefix_len: Column) -> Column:
    """Return the number of addresses in a CIDR block with the given prefix length."""
    return bit_mask(ADDRESS_BITS - prefix_len)
