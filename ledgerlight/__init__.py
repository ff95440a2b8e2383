"""ledgerlight: product sales analytics and batch/stream prompt answering on Spark.

Two workloads, both expressed as DataFrame plans:

* Sales analysis: sales rows -> per-product statistics -> performance tier ->
  recommended action -> nested summary report, with JSON hand-off files in
  between and a reader that refuses damaged hand-off files.
* Prompt answering: raw JSON request bodies -> prompt check -> language model
  (run inside Spark tasks through Arrow batches) -> one JSON response per request,
  in batch or as a resumable stream.
"""

__version__ = "0.1.0"
