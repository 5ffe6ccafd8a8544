"""Networks exported to ONNX, such as a pretrained ResNet."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from mienframe import storage

MAX_MODEL_BYTES = 1 << 30


@dataclass(frozen=True)
class OnnxNetwork:
    """An ONNX model with a single batched tensor input, whose first output is logits or features.

    The model is broadcast once to each executor and loaded once per Python worker.
    """

    digest: str
    content: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OnnxNetwork:
        storage.require_path(spark, path, "Exported network")
        if storage.file_size(spark, path) > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES} bytes.")
        return cls.of(spark, storage.read_bytes(spark, path))

    @classmethod
    def of(cls, spark: SparkSession, content: bytes) -> OnnxNetwork:
        return cls(
            hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)
        )

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        session = _open(self)
        model_input = session.get_inputs()[0]
        # Many exported models have a fixed batch size, so zero-pad the last batch.
        batch_size = (
            model_input.shape[0]
            if isinstance(model_input.shape[0], int)
            else len(tensors)
        )
        n_pad = -len(tensors) % batch_size
        padded = (
            np.pad(tensors, [(0, n_pad), (0, 0), (0, 0), (0, 0)]) if n_pad else tensors
        )
        batches = np.split(padded, len(padded) // batch_size)
        outputs = [session.run(None, {model_input.name: batch})[0] for batch in batches]
        return np.concatenate(outputs).reshape(len(padded), -1)[: len(tensors)]


@lru_cache(maxsize=2)
def _open(network: OnnxNetwork):
    import onnxruntime

    # Use a single thread, since Spark already runs one task per core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(
        network.content.value, options, ["CPUExecutionProvider"]
    )
