"""Model registry and executor-side inference for ONNX sentence models.

Requires ``onnxruntime`` and ``tokenizers`` on every node.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from depotlens.embedding.encoders import Encode
from depotlens.sources.files import Location
from depotlens.sources.objects import compute_object_checksums
from depotlens.sources.stored import StoredTable

_WINDOWS_PER_CALL = 64
_MODEL_FILES = ("model.onnx", "tokenizer.json")
_SETTINGS = ("model_file", "tokenizer_file", "window", "dimension", "identity")


@dataclass(frozen=True)
class SentenceModel:
    """An encoder that mean-pools a transformer's token vectors (Reimers and Gurevych, 2019).

    Text longer than ``window`` tokens is split into consecutive windows and pooled across all of
    them, so nothing is truncated. Use ``ModelRegistry.encoder`` to get an instance.
    """

    model_file: str
    tokenizer_file: str
    window: int
    dimension: int
    identity: str
    # Workers reuse broadcast values across tasks, so this caches the ONNX session per worker.
    opened: Broadcast[list]

    def load(self) -> Encode:
        session, tokenizer = self._open()

        def encode(texts: Sequence[str]) -> np.ndarray:
            windows = [
                (text_idx, window.ids)
                for text_idx, encoding in enumerate(
                    tokenizer.encode_batch_fast(list(texts))
                )
                if not all(encoding.special_tokens_mask)
                for window in (encoding, *encoding.overflowing)
            ]
            # Batch windows of similar length together to minimize padding.
            windows.sort(key=lambda window: len(window[1]))
            sums = np.zeros((len(texts), self.dimension))
            for start in range(0, len(windows), _WINDOWS_PER_CALL):
                text_indices, token_ids = zip(
                    *windows[start : start + _WINDOWS_PER_CALL]
                )
                np.add.at(
                    sums, list(text_indices), _sum_token_vectors(session, token_ids)
                )
            return sums

        return encode

    def measured(self) -> SentenceModel:
        """Run the model once to validate it, and return a copy with the inferred dimension."""
        session, tokenizer = self._open()
        return replace(
            self,
            dimension=_sum_token_vectors(session, [tokenizer.encode("a").ids]).shape[1],
        )

    def _open(self) -> list:
        if not self.opened.value:
            self.opened.value.extend(self._read_files())
        return self.opened.value

    def _read_files(self) -> tuple:
        import onnxruntime
        from tokenizers import Tokenizer

        # Use a single thread because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            SparkFiles.get(self.model_file), options, providers=["CPUExecutionProvider"]
        )
        tokenizer = Tokenizer.from_file(SparkFiles.get(self.tokenizer_file))
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.window)
        return session, tokenizer


def _sum_token_vectors(session, windows: Sequence[Sequence[int]]) -> np.ndarray:
    """Sum the token vectors in each window, handling both pooled and per-token model outputs."""
    lengths = np.array([len(window) for window in windows])
    mask = np.arange(lengths.max()) < lengths[:, None]
    input_ids = np.zeros(mask.shape, np.int64)
    input_ids[mask] = np.concatenate(windows)
    inputs = {
        "input_ids": input_ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(input_ids),
    }
    output = session.run(
        None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
    )[0]
    if output.ndim == 2:
        return output * lengths[:, None]
    return np.einsum("wt,wtd->wd", mask.astype(output.dtype), output).astype(np.float64)


class ModelRegistry:
    """A registry of named sentence models, stored in a directory shared across the cluster.

    A name resolves to its latest registered version. Stored vectors record the identity of the
    model files, so they are never attributed to a different model.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._files = f"{base_path}/files"
        self._table = StoredTable(spark, f"{base_path}/models")

    def models(self) -> DataFrame:
        """Return one row per model version, with its settings, size and checksum."""
        return self._table.read()

    def register(self, name: str, location: str, window: int = 256) -> SentenceModel:
        """Fetch ``model.onnx`` and ``tokenizer.json`` from ``location``, and return the encoder.

        Nothing is copied if the name already stands for the same files.
        """
        metadata = compute_object_checksums(
            self._spark, location, f"{{{','.join(_MODEL_FILES)}}}"
        ).collect()
        metadata = {file.file_name: file for file in metadata}
        if missing := [file for file in _MODEL_FILES if file not in metadata]:
            raise FileNotFoundError(f"{location} has no {' and no '.join(missing)}")
        identity = "-".join(
            [
                *(metadata[file].content_sha256[:16] for file in _MODEL_FILES),
                str(window),
            ]
        )
        if getattr(self._entry(name), "identity", None) != identity:
            copied_files = [self._fetch(location, file) for file in _MODEL_FILES]
            model = self._ship(*copied_files, window, 0, identity).measured()
            entry = {"model_name": name, "version": self._table.version() + 1}
            entry |= {setting: getattr(model, setting) for setting in _SETTINGS}
            entry |= {
                key: metadata[_MODEL_FILES[0]][key]
                for key in ("size_bytes", "content_sha256")
            }
            self._table.append(
                self._spark.createDataFrame(pa.Table.from_pylist([entry]))
            )
        return self.encoder(name)

    def encoder(self, name: str) -> SentenceModel:
        """Distribute a model's files to all current and future executors and return its encoder."""
        entry = self._entry(name)
        if entry is None:
            raise KeyError(f"no model is registered as {name!r}")
        return self._ship(*(entry[setting] for setting in _SETTINGS))

    def _entry(self, name: str) -> Row | None:
        if not self._table.exists():
            return None
        return (
            self.models()
            .filter(col("model_name") == name)
            .orderBy(desc("version"))
            .first()
        )

    def _fetch(self, location: str, file: str) -> str:
        # SparkFiles resolves files by base name, so each copy needs a unique name.
        unique_name = f"{uuid.uuid4().hex}-{file}"
        target = Location(self._spark, f"{self._files}/{unique_name}")
        Location(self._spark, f"{location}/{file}").copy_to(target)
        return unique_name

    def _ship(self, model_file: str, tokenizer_file: str, *settings) -> SentenceModel:
        sc = self._spark.sparkContext
        for file in (model_file, tokenizer_file):
            if not any(added_path.endswith(file) for added_path in sc.listFiles):
                sc.addFile(Location(self._spark, f"{self._files}/{file}").uri)
        return SentenceModel(model_file, tokenizer_file, *settings, sc.broadcast([]))
