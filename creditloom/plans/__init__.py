"""Credit features implemented as DataFrame transformations, one module per table.

Aggregated features are named ``<prefix><input>_<statistic>`` and follow the rules of
:mod:`creditloom.operators.aggregate`. Input rows are not deduplicated, and results do not depend on row order.
"""
