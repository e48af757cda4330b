SELECT *, WHOLE_NUMBER(name) AS zipcode FROM outline_rings JOIN boundary_names USING (stem, polygon_id)
