"""Structured Streaming jobs over the landing zone.

Each job reads landed JSON files as a file stream and handles every
micro-batch in ``foreachBatch`` with the same operators as the batch jobs.
Every write of a micro-batch either goes to a folder named by its batch id
(replaced when the batch is replayed) or is an anti-joined append, so a batch
replayed after a failure changes nothing that was already committed.
"""
