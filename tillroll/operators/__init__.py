"""DataFrame-to-DataFrame operators over the order feed and the stored tables.

``records`` maps each feed record to a row; ``cleaning`` validates and
de-duplicates; ``users`` builds and merges per-buyer summaries; ``reports``,
``baskets``, ``sketches``, ``graph`` and ``models`` answer analysts' questions;
``sequence`` holds the skew-safe ordered-neighbour and numbering operators.
"""
