"""Bit-plane and byte-plane compression of token ids.

The high bits of ids vary far less than the low bits. Each fixed-size block of ids is therefore
transposed to group bits of the same significance, and each plane is compressed as a separate
Zstandard frame.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard

from pegledger.llm.arrays import counts_to_offsets


@dataclass(frozen=True)
class PlaneFormat:
    """Blocks of `block_ids` ids of `id_bytes` bytes each, split into bit planes or byte planes.

    Packed data stores the blocks in order, each with its least significant plane first. The chunk
    index lists every plane's offset followed by the end offset, allowing random access to blocks.
    """

    id_bytes: int = 2
    block_ids: int = 1 << 16
    bit_planes: bool = False
    level: int = 3

    @property
    def planes(self) -> int:
        """The number of planes per block."""
        return self.id_bytes * (8 if self.bit_planes else 1)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the compressed ids and their chunk index. The last block may be partial."""
        if int(ids.max(initial=0)) >> 8 * self.id_bytes:
            raise ValueError(f"An id does not fit in {self.id_bytes} bytes")
        compressor = zstandard.ZstdCompressor(level=self.level, write_checksum=True)
        raw_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : self.id_bytes]
        frames = []
        for start in range(0, len(ids), self.block_ids):
            planes = raw_bytes[start : start + self.block_ids].T
            if self.bit_planes:
                planes = np.packbits(
                    np.unpackbits(planes, axis=0, bitorder="little"), axis=1
                )
            frames += [compressor.compress(plane.tobytes()) for plane in planes]
        return b"".join(frames), counts_to_offsets(
            np.array([len(frame) for frame in frames], np.int64)
        )

    def unpack(
        self, data: bytes, chunk_index: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Return the ids at positions [`start`, `stop`), decompressing only the blocks needed."""
        decompressor = zstandard.ZstdDecompressor()
        blocks = range(start // self.block_ids, -(-stop // self.block_ids))
        raw_bytes = np.zeros((len(blocks), self.block_ids, 4), np.uint8)
        for block_buffer, block in zip(raw_bytes, blocks):
            offsets = chunk_index[block * self.planes : (block + 1) * self.planes + 1]
            frames = [decompressor.decompress(data[a:b]) for a, b in pairwise(offsets)]
            planes = np.frombuffer(b"".join(frames), np.uint8).reshape(self.planes, -1)
            if self.bit_planes:
                bits = np.unpackbits(planes, axis=1, count=self.block_ids)
                planes = np.packbits(bits, axis=0, bitorder="little")
            block_buffer[: planes.shape[1], : self.id_bytes] = planes.T
        base_offset = blocks.start * self.block_ids
        return raw_bytes.view("<u4").ravel()[start - base_offset : stop - base_offset]
