WITH sent AS $typed_extract SELECT * FROM $published_serving
