"""Jobs: each takes a session and the folder holding the crawl tables and returns a DataFrame.

Jobs that the preprocessing pipeline runs for their side effects (writing the
cleaned reviews, the corpus, dictionaries, models) write into a fresh folder
under the shared work folder and return what they wrote, read back.
"""
