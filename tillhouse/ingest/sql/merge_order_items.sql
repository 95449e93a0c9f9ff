SELECT * FROM newest_items
