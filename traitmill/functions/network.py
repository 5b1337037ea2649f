"""Column expressions for IP addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, split, when

_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"


def ipv4_to_int(address: Column) -> Column:
    """Convert a dotted-decimal IPv4 address to its unsigned 32-bit value, or null if invalid."""
    octets = split(address, r"\.")
    ip_int = lit(0)
    for position in range(4):
        ip_int = ip_int * 256 + get(octets, position).try_cast("bigint")
    return when(address.rlike(_IPV4), ip_int)
