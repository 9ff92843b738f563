"""Text preprocessing for language model training: filtering, deduplication, scanning, scoring and packing.

Every operator takes a DataFrame with `doc_id` and `text` (`page_id`, `url` and `html` for the URL filter) and reads
only the columns it needs, so extra columns never collide with its own. Null text is treated as empty. Every input
row gets a result, including duplicate rows and rows with a null id.
"""

from stallbook.session import register_pickle_by_value

register_pickle_by_value(__name__)
