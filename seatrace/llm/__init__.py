"""Text-corpus operators for building language-model training data.

Every operator takes a DataFrame of documents (or pages, or vectors) and
returns a DataFrame.  Work that needs whole texts runs as NumPy over Arrow
batches inside Spark tasks; grouping, joins and counts are DataFrame
operations.  Task functions travel with the job, so executors need no install.
"""

from seatrace.session import ship_with_tasks

ship_with_tasks(__name__)
