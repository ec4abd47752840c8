"""Text analytics for calls and emails: transcripts, search, sentiment, keywords, objections and topics."""
