"""Stream VByte codec (Lemire, Kurz and Rupp, 2018), which stores unsigned 32-bit integers in one to four bytes each.

Lengths are stored separately from the data in control bytes, at two bits per value. The decoder can therefore
locate every value with a 256-row lookup table instead of scanning the data byte by byte.
"""

import numpy as np

# The four lengths encoded by each control byte, least significant bits first.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(
    np.uint8
)
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` as control bytes and little-endian data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = (
        (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    )
    fields = np.pad(length_codes, (0, -len(length_codes) % 4)).reshape(-1, 4)
    control = fields[:, 0] | fields[:, 1] << 2 | fields[:, 2] << 4 | fields[:, 3] << 6
    byte_mask = _MASKS[length_codes + 1].astype("<u4").view(np.uint8) > 0
    return control.tobytes(), values.view(np.uint8)[byte_mask].tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values. Raises ``ValueError`` if the control and data streams have inconsistent sizes."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    if len(lengths) != count or lengths.sum(dtype=np.int64) != len(data):
        raise ValueError("the control bytes don't describe the data bytes")
    # Element i of this view is the four bytes that start at byte i.
    words = np.ndarray(len(data), "<u4", data + bytes(4), strides=(1,))
    return words[np.cumsum(lengths, dtype=np.int64) - lengths] & _MASKS[lengths]


def count_control_bytes(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return (count + 3) // 4
