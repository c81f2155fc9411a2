"""shiftflow: Spark jobs for work-shift data.

Nested shift records arrive from a paged JSON feed. shiftflow flattens them into
four typed tables (shifts, breaks, allowances, award interpretations), prices each
shift, checks types and keys before anything is stored, keeps a dated history of
six KPIs, and reports on costs, breaks and feed quality. Every job is a plain
function from DataFrames to DataFrames, so Catalyst plans the whole job and the
work is spread over the cluster.
"""

__version__ = "0.1.0"
