"""Runnable queries: each takes a session and a folder of flight tables.

A plan reads the tables it needs from ``data_dir``, wires the operators
together and returns the result as a lazy DataFrame. Plans that train,
save or stream write below the session's shared work folder
(``spark.checkpoint.dir``).
"""
