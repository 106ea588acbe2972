"""Per-frame codecs used inside Python workers: the bytes-literal wire text, the xz
container and image codecs.  These are small helpers; Spark schedules and partitions the
work around them."""

from __future__ import annotations

import ast
import base64
import lzma
import re
import struct
import zlib

import numpy as np

ONE_LITERAL = re.compile(r"""b(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")""", re.DOTALL)
# Default cap on the decompressed size of one frame payload.
MAX_DECODED_BYTES = 64 * 1024 * 1024
# A PNG that states more pixels than this is refused before it is inflated.
MAX_PIXEL_BYTES = 1024 * 1024 * 1024


class FrameError(ValueError):
    """A frame that cannot be unpacked; the message says which step failed."""


# -- wire text -------------------------------------------------------------------------

def literal_to_bytes(text: str) -> bytes:
    """Bytes from their Python literal text, b'...' or b"..." with backslash escapes.

    ``ast.literal_eval`` only evaluates literals, so nothing in the text is executed.
    """
    if not isinstance(text, str) or not ONE_LITERAL.fullmatch(text):
        raise FrameError("malformed_literal")
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError) as err:
        raise FrameError("malformed_literal") from err
    if not isinstance(value, bytes):
        raise FrameError("malformed_literal")
    return value


def bytes_to_literal(data: bytes) -> str:
    """The Python literal text of ``data`` (the camera's wire form)."""
    return repr(bytes(data))


# -- xz container ----------------------------------------------------------------------

def xz_compress(data: bytes) -> bytes:
    return lzma.compress(data, format=lzma.FORMAT_XZ)


def xz_decompress(data: bytes, max_bytes: int = MAX_DECODED_BYTES) -> bytes:
    """Decompress one xz stream, refusing truncated or corrupt input and outputs over the cap."""
    decomp = lzma.LZMADecompressor(format=lzma.FORMAT_XZ)
    try:
        out = decomp.decompress(data, max_length=max_bytes + 1)
    except lzma.LZMAError as err:
        raise FrameError("corrupt_xz") from err
    if len(out) > max_bytes:
        raise FrameError("too_large")
    if not decomp.eof:
        raise FrameError("truncated_xz")
    return out


def xz_size(data: bytes, step: int = 1 << 20) -> int:
    """Bytes that one xz stream holds, counted a part at a time, so any size is fine."""
    decomp, size = lzma.LZMADecompressor(format=lzma.FORMAT_XZ), 0
    try:
        while not decomp.eof:
            part = decomp.decompress(data, max_length=step)
            if not part and not decomp.eof and decomp.needs_input:
                raise FrameError("truncated_xz")
            size, data = size + len(part), b""
    except (lzma.LZMAError, EOFError) as err:
        raise FrameError("corrupt_xz") from err
    return size


# -- images ----------------------------------------------------------------------------

def to_rgb(pixels: np.ndarray, channels: str) -> np.ndarray:
    """An H x W x 3 array in RGB order, whatever order it was stored in."""
    order = (channels or "RGB").upper()
    if order == "RGB":
        return pixels
    if order == "BGR":
        return pixels[:, :, ::-1]
    raise FrameError(f"unknown_channels:{channels}")


def image_array(height: int, width: int, data: bytes) -> np.ndarray:
    expected = int(height) * int(width) * 3
    if data is None or len(data) != expected:
        raise FrameError("bad_pixel_buffer")
    return np.frombuffer(data, dtype=np.uint8).reshape(int(height), int(width), 3)


def _png_chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


class PngCodec:
    """Lossless 8-bit RGB PNG; the default codec, so round trips are pixel-exact."""

    name = "png"
    extension = "png"

    def encode(self, rgb: np.ndarray) -> bytes:
        h, w, _ = rgb.shape
        raw = np.zeros((h, w * 3 + 1), dtype=np.uint8)
        raw[:, 1:] = np.ascontiguousarray(rgb, dtype=np.uint8).reshape(h, w * 3)
        header = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
        return (b"\x89PNG\r\n\x1a\n" + _png_chunk(b"IHDR", header)
                + _png_chunk(b"IDAT", zlib.compress(raw.tobytes(), 6)) + _png_chunk(b"IEND", b""))

    def decode(self, data: bytes) -> np.ndarray:
        if not data.startswith(b"\x89PNG\r\n\x1a\n"):
            raise FrameError("not_png")
        pos, idat, header = 8, [], None
        try:
            while pos < len(data):
                (length,) = struct.unpack(">I", data[pos:pos + 4])
                kind, body = data[pos + 4:pos + 8], data[pos + 8:pos + 8 + length]
                pos += 12 + length
                if kind == b"IHDR":
                    header = struct.unpack(">IIBBBBB", body)
                elif kind == b"IDAT":
                    idat.append(body)
                elif kind == b"IEND":
                    break
            if header is None:
                raise FrameError("bad_png")
            w, h, depth, color, _, _, interlace = header
            if depth != 8 or interlace != 0 or color not in (0, 2, 6):
                raise FrameError("unsupported_png")
            bpp = {0: 1, 2: 3, 6: 4}[color]
            stated = h * (w * bpp + 1)
            if stated > MAX_PIXEL_BYTES:
                raise FrameError("too_large")
            raw = np.frombuffer(zlib.decompressobj().decompress(b"".join(idat), stated + 1), dtype=np.uint8)
        except (struct.error, zlib.error) as err:
            raise FrameError("bad_png") from err
        stride = w * bpp
        if raw.size != h * (stride + 1):
            raise FrameError("bad_png")
        rows = raw.reshape(h, stride + 1)
        out = np.zeros((h, stride), dtype=np.uint8)
        prev = np.zeros(stride, dtype=np.int32)
        for y in range(h):
            f, line = rows[y, 0], rows[y, 1:].astype(np.int32)
            if f == 0:
                cur = line
            elif f == 2:
                cur = (line + prev) & 0xFF
            else:
                cur = np.zeros(stride, dtype=np.int32)
                for x in range(stride):
                    left = cur[x - bpp] if x >= bpp else 0
                    up_left = prev[x - bpp] if x >= bpp else 0
                    if f == 1:
                        pred = left
                    elif f == 3:
                        pred = (left + prev[x]) // 2
                    elif f == 4:
                        pred = _paeth(int(left), int(prev[x]), int(up_left))
                    else:
                        raise FrameError("bad_png")
                    cur[x] = (line[x] + pred) & 0xFF
            out[y] = cur
            prev = cur
        pixels = out.reshape(h, w, bpp)
        if bpp == 1:
            return np.repeat(pixels, 3, axis=2)
        return pixels[:, :, :3]


class JpegCodec:
    """JPEG at a given quality through OpenCV or Pillow, when either is installed."""

    name = "jpeg"
    extension = "jpg"

    def __init__(self, quality: int = 90):
        self.quality = quality

    def encode(self, rgb: np.ndarray) -> bytes:
        try:
            import cv2
            ok, buf = cv2.imencode(".jpg", rgb[:, :, ::-1], [int(cv2.IMWRITE_JPEG_QUALITY), self.quality])
            if not ok:
                raise FrameError("encode_failed")
            return buf.tobytes()
        except ImportError:
            import io

            from PIL import Image
            out = io.BytesIO()
            Image.fromarray(rgb).save(out, format="JPEG", quality=self.quality)
            return out.getvalue()

    def decode(self, data: bytes) -> np.ndarray:
        try:
            import cv2
            img = cv2.imdecode(np.frombuffer(data, np.uint8), cv2.IMREAD_COLOR)
            if img is None:
                raise FrameError("bad_image")
            return img[:, :, ::-1]
        except ImportError:
            import io

            from PIL import Image
            try:
                return np.asarray(Image.open(io.BytesIO(data)).convert("RGB"))
            except (OSError, ValueError, Image.DecompressionBombError) as err:
                raise FrameError("bad_image") from err


class AnyImageCodec:
    """Decodes PNG with the built-in reader and anything else with JPEG support if present."""

    def __init__(self):
        self.png = PngCodec()

    def decode(self, data: bytes) -> np.ndarray:
        if data.startswith(b"\x89PNG"):
            return self.png.decode(data)
        try:
            return JpegCodec().decode(data)
        except ImportError as err:
            raise FrameError("no_codec_for_image") from err


def encode_wire(data: bytes, wire: str = "literal") -> str:
    """Payload bytes as message text: a Python bytes literal (the cameras' format) or base64."""
    if wire == "base64":
        return base64.b64encode(bytes(data)).decode("ascii")
    return bytes_to_literal(data)


def decode_wire(text: str, wire: str = "literal") -> bytes:
    """Message text back to payload bytes.  ``wire="auto"`` tells a literal (leading b' or
    b") from base64."""
    if wire == "auto":
        wire = "literal" if isinstance(text, str) and text[:2] in ("b'", 'b"') else "base64"
    if wire == "base64":
        try:
            return base64.b64decode(text, validate=True)
        except (ValueError, TypeError) as err:
            raise FrameError("malformed_base64") from err
    return literal_to_bytes(text)


def unpack_literal(text: str, codec=None, max_bytes: int = MAX_DECODED_BYTES, wire: str = "literal") -> np.ndarray:
    """Wire text -> xz -> image -> RGB pixels."""
    codec = codec or AnyImageCodec()
    return codec.decode(xz_decompress(decode_wire(text, wire), max_bytes))


def pack_image(rgb: np.ndarray, codec=None) -> tuple[bytes, int]:
    """RGB pixels -> encoded image -> xz stream.  Returns (payload, encoded size)."""
    codec = codec or PngCodec()
    encoded = codec.encode(rgb)
    return xz_compress(encoded), len(encoded)
