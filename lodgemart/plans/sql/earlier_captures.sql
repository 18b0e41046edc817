FROM main.property_captures QUALIFY captured_at < max(captured_at) OVER ()
