"""revlens: place-review analytics on Spark.

Turns crawled place pages and review exports into cleaned, labelled and
balanced review corpora, profiles and encodes them for sequence models,
trains and evaluates a sentiment classifier, and reports on places
and crawls.  Every job is a DataFrame plan; Python runs on executors only in
the HTML field scanner (``revlens.operators.html``) and in the per-task
frequent-token summaries (``revlens.operators.sketches``).
"""

__all__ = ["session", "schemas"]
