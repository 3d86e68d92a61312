"""weft: batch and streaming analytics on Spark DataFrames.

The library covers social-graph and access-log analysis, retail transaction
reports, point-in-rectangle joins, grid density hotspots, k-means clustering,
nested person documents and their updates, and tree traversal, together with
the text readers, writers and seeded generators that feed them.

Layout:

* ``weft.operators``  -- DataFrame-in, DataFrame-out operators, one module per domain.
* ``weft.sources``    -- readers, writers and seeded table generators.
* ``weft.functions``  -- reusable column expressions (id ordering, grid cells, parsing).
* ``weft.plans``      -- end-to-end jobs: read the tables in a folder, run operators,
                         write their outputs, return the result DataFrame.
* ``weft.streaming``  -- Structured Streaming versions of the access-log jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
