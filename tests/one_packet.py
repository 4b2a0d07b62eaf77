"""A plain decoder of one Ethernet frame, to compare the library's decoding of many at once with."""

import ipaddress
import struct

ETH_IPV4, ETH_IPV6, ETH_VLAN, ETH_QINQ = 0x0800, 0x86DD, 0x8100, 0x88A8
IPV6_EXTENSIONS = {0, 43, 60}
IPV6_FRAGMENT = 44


def _ip_payload(frame: bytes) -> tuple[int, int] | None:
    """(ethertype, offset of the IP header) after Ethernet and one VLAN tag."""
    if len(frame) < 14:
        return None
    eth_type = int.from_bytes(frame[12:14], "big")
    offset = 14
    if eth_type in (ETH_VLAN, ETH_QINQ):
        if len(frame) < 18:
            return None
        eth_type = int.from_bytes(frame[16:18], "big")
        offset = 18
    return eth_type, offset


def decode_frame(frame: bytes) -> tuple | None:
    """(src_ip, dst_ip, src_port, dst_port, protocol, header_len, payload_len,
    tcp_flags, tcp_window) for a TCP or UDP frame, else None."""
    found = _ip_payload(frame)
    if found is None:
        return None
    eth_type, off = found
    if eth_type == ETH_IPV4:
        if len(frame) < off + 20 or frame[off] >> 4 != 4:
            return None
        ihl = (frame[off] & 0x0F) * 4
        total = int.from_bytes(frame[off + 2:off + 4], "big")
        if int.from_bytes(frame[off + 6:off + 8], "big") & 0x1FFF:
            return None  # a later fragment carries no transport header
        proto = frame[off + 9]
        src = str(ipaddress.IPv4Address(frame[off + 12:off + 16]))
        dst = str(ipaddress.IPv4Address(frame[off + 16:off + 20]))
        l4 = off + ihl
        ip_payload = total - ihl
    elif eth_type == ETH_IPV6:
        if len(frame) < off + 40 or frame[off] >> 4 != 6:
            return None
        ip_payload = int.from_bytes(frame[off + 4:off + 6], "big")
        proto = frame[off + 6]
        src = ipaddress.IPv6Address(frame[off + 8:off + 24]).compressed
        dst = ipaddress.IPv6Address(frame[off + 24:off + 40]).compressed
        l4 = off + 40
        while proto in IPV6_EXTENSIONS or proto == IPV6_FRAGMENT:
            if len(frame) < l4 + 8:
                return None
            if proto == IPV6_FRAGMENT:
                if int.from_bytes(frame[l4 + 2:l4 + 4], "big") & 0xFFF8:
                    return None
                ext = 8
            else:
                ext = (frame[l4 + 1] + 1) * 8
            proto = frame[l4]
            l4 += ext
            ip_payload -= ext
    else:
        return None
    if proto == 6:
        if len(frame) < l4 + 16:
            return None
        sport, dport = struct.unpack_from(">HH", frame, l4)
        hdr = (frame[l4 + 12] >> 4) * 4
        flags = frame[l4 + 13]
        window = int.from_bytes(frame[l4 + 14:l4 + 16], "big")
        return src, dst, sport, dport, 6, hdr, ip_payload - hdr, flags, window
    if proto == 17:
        if len(frame) < l4 + 4:
            return None
        sport, dport = struct.unpack_from(">HH", frame, l4)
        return src, dst, sport, dport, 17, 8, ip_payload - 8, 0, None
    return None
