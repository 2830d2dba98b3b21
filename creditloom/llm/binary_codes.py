"""One-bit quantization of unit vectors, with unbiased inner product estimates and error bounds (Gao and Long, 2024).

Each vector is randomly rotated and quantized to its sign bits. The inner product of the sign vector and
the rotated vector is stored as a correction factor. Dividing the sign vector's inner product with a query
vector by that factor gives an unbiased estimate of the true inner product, because the rotation randomizes
the direction of the residual. The query vector is quantized to four bits per dimension with stochastic rounding.
"""

from dataclasses import dataclass

import numpy as np

_WORD_BITS = 64
_MAX_QUANTIZATION_LEVEL = 15


def code_bits(dimension: int) -> int:
    """Return the code length in bits: ``dimension`` rounded up to a multiple of the word size."""
    return -(-dimension // _WORD_BITS) * _WORD_BITS


def random_rotation(dimension: int, rng: np.random.Generator) -> np.ndarray:
    """Sample a uniformly random matrix that maps to :func:`code_bits` dimensions and preserves inner products."""
    q, r = np.linalg.qr(rng.standard_normal((code_bits(dimension), dimension)))
    return (q * np.sign(np.diag(r))).T


def encode(rotated: np.ndarray, rounding_noise: np.ndarray) -> np.ndarray:
    """Encode each rotated unit vector as a fixed-size record, using uniform ``rounding_noise`` of the same shape."""
    codes = np.empty(len(rotated), _record_dtype(rotated.shape[1]))
    codes["signs"] = np.packbits(rotated > 0, axis=1)
    codes["factor"] = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
    codes["step"] = 2 * np.abs(rotated).max(axis=1) / _MAX_QUANTIZATION_LEVEL
    levels = np.clip(
        rotated / codes["step"][:, None] + _MAX_QUANTIZATION_LEVEL / 2 + rounding_noise,
        0,
        _MAX_QUANTIZATION_LEVEL,
    ).astype(np.uint8)
    codes["levels"] = levels[:, ::2] << 4 | levels[:, 1::2]
    return codes


@dataclass(frozen=True)
class Codes:
    """Quantized vectors unpacked for matrix multiplication."""

    corrected_signs: np.ndarray
    factors: np.ndarray
    coarse_vectors: np.ndarray
    steps: np.ndarray

    @classmethod
    def unpack(cls, records: bytes, dimension: int) -> "Codes":
        """Decode concatenated records produced by :func:`encode`."""
        num_bits = code_bits(dimension)
        codes = np.frombuffer(records, _record_dtype(num_bits))
        signs = (
            np.unpackbits(codes["signs"], axis=1) * np.float32(2) - 1
        ) / num_bits**0.5
        levels = np.stack(
            [codes["levels"] >> 4, codes["levels"] & _MAX_QUANTIZATION_LEVEL], axis=2
        ).reshape(len(codes), num_bits)
        coarse_vectors = (levels - np.float32(_MAX_QUANTIZATION_LEVEL / 2)) * codes[
            "step"
        ][:, None]
        return cls(
            signs / codes["factor"][:, None],
            codes["factor"],
            coarse_vectors,
            codes["step"],
        )

    def estimates(self, left: slice, right: slice) -> np.ndarray:
        """Estimate the pairwise inner products between the ``left`` and ``right`` vectors."""
        return self.corrected_signs[left] @ self.coarse_vectors[right].T

    def deviations(self, left: slice, right: slice, min_cosine: float) -> np.ndarray:
        """Bound the standard deviation of :meth:`estimates` for pairs whose true cosine is at least ``min_cosine``."""
        factors = self.factors[left, None]
        sign_variance = (
            np.maximum(1 - factors**2, 0)
            * (1 - min_cosine**2)
            / (self.corrected_signs.shape[1] - 1)
        )
        return np.sqrt(sign_variance + self.steps[right] ** 2 / 4) / factors


def _record_dtype(num_bits: int) -> np.dtype:
    return np.dtype(
        [
            ("signs", "u1", num_bits // 8),
            ("factor", "<f4"),
            ("levels", "u1", num_bits // 2),
            ("step", "<f4"),
        ]
    )
