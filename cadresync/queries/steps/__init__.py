"""Individual pipeline steps exposed as standalone queries.

Use them to rerun a step in isolation or to find the step at which a record is modified or dropped.
Results keep `seq` or `response_id` so that they can be traced back to the input.
"""
